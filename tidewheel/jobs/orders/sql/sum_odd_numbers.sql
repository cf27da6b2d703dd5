SELECT sum(quantity) FILTER (abs(quantity % 2) = 1)::BIGINT AS odd_sum FROM raw_orders
