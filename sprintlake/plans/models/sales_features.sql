SELECT deal_id, coalesce(quantity, 1) AS quantity, coalesce(unit_price, 5000) AS unit_price,
       coalesce(discount, 0) AS discount, coalesce(isodow(sold_on) - 1, 0)::INT AS day_of_week,
       coalesce(day(sold_on), 1)::INT AS day_of_month, coalesce(month(sold_on), 1)::INT AS month,
       coalesce(total_amount, coalesce(quantity, 1) * coalesce(unit_price, 5000)) AS label
FROM deals
