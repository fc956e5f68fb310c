-- The feed with dimension names and types.
SELECT seq, CustomerID AS Customer_id, Name, Address FROM customer_updates
