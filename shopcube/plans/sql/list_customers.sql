-- Every customer, by name (nulls last) then id.
SELECT id, name, email, phone, address
FROM shop_customers
ORDER BY name ASC NULLS LAST, id
