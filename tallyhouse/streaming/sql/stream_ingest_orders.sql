-- Each streamed order once, accepted or set aside as incomplete.
SELECT DISTINCT *,
       if(customer_id IS NULL OR order_date IS NULL OR status IS NULL, 'quarantine', 'accepted')
           AS destination
FROM shop_orders
