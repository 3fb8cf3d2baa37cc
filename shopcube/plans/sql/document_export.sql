-- One flat document per order, money as double.
WITH RECURSIVE {{warehouse}}
SELECT * FROM order_documents
