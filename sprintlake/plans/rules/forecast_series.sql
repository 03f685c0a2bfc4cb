WITH daily AS (
    SELECT product_id, sold_on - DATE '2025-06-30' AS day, sum(total_amount) AS amount
    FROM deals WHERE product_id IS NOT NULL AND total_amount IS NOT NULL AND sold_on <= DATE '2025-06-30' GROUP BY ALL
), calendar AS (
    SELECT product_id, unnest(generate_series(min(day), 0)) AS day FROM daily GROUP BY product_id
), fitted AS (
    SELECT product_id, avg(sales) AS mean, stddev_pop(sales) AS deviation, regr_slope(sales, day) AS slope,
           unnest(generate_series(1, 30))::INT AS step
    FROM (SELECT *, coalesce(amount, 0) AS sales FROM calendar LEFT JOIN daily USING (product_id, day))
    GROUP BY product_id HAVING count(*) >= 7
)
SELECT product_id, DATE '2025-06-30' + step AS forecast_day,
       round(expected::DECIMAL(28, 8), 2)::DOUBLE AS predicted_value,
       round(greatest(0, expected - deviation)::DECIMAL(28, 8), 2)::DOUBLE AS lower_bound,
       round((expected + deviation)::DECIMAL(28, 8), 2)::DOUBLE AS upper_bound,
       (0.9 - 0.01 * step)::DOUBLE AS confidence
FROM (SELECT *, greatest(0, mean + slope * step + 0.2 * deviation * sin(2 * pi() * step / 7)) AS expected FROM fitted)
