SELECT
    order_id,
    upper(customer_name) AS name_upper,
    lower(customer_name) AS name_lower,
    array_to_string(
        list_transform(string_split(customer_name, ' '), lambda word: upper(word[1]) || lower(word[2:])), ' '
    ) AS name_title,
    length(customer_name)::INTEGER AS name_length,
    left(customer_name, 4) AS first_4_chars,
    trim(customer_name, ' ') AS name_trimmed,
    regexp_replace(customer_name, '[^a-zA-Z \t-\r]', '', 'g') AS name_letters,
    string_split(customer_name, ' ')[1] AS first_name,
    string_split(customer_name, ' ')[2] AS second_name,
    concat_ws(' | ', customer_name, country) AS name_country,
    regexp_extract(email, '(?s)@(.*)', 1) AS email_domain,
    regexp_replace(email, '(?s)@.+', '@masked.example') AS email_masked,
    regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') AS is_valid_email,
    lpad(order_id, 10, '0') AS order_id_padded
FROM basket_orders
