-- Every rejected call of the log with its reason.
WITH RECURSIVE {{warehouse}}
SELECT seq, kind, reason FROM rejected_calls
