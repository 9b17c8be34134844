-- The declared months with their positions.
SELECT unnest(['Feb', 'Mar', 'May', 'June', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']) AS month_name,
       unnest(range(1, 11))::INT AS month_no
