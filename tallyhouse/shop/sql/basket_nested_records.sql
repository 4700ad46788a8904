SELECT
    order_id,
    struct_pack(customer_id, customer_name, contact := struct_pack(email, country)) AS customer,
    struct_pack(products, prices, status) AS order_details,
    email AS contact_email,
    country AS contact_country,
    status AS order_status
FROM basket_orders
