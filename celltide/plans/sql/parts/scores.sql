-- uses: usable_users, usable_items
SELECT user_id, item_id, list_dot_product(u.features, i.features) AS score
FROM usable_users u, usable_items i
