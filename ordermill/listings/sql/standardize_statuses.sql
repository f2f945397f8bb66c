SELECT *
FROM (SELECT order_id, replace(upper(trim(status, ' ')), ' ', '_'), status FROM shop_orders)
    AS statuses (order_id, status, previous_status)
WHERE status <> previous_status
