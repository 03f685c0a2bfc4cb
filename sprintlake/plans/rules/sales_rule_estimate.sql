SELECT deal_id,
       round(coalesce(quantity, 1)::DECIMAL(20, 6) * coalesce(unit_price, 5000)::DECIMAL(20, 6)
                 * CASE WHEN isodow(sold_on) >= 6 THEN 0.8 ELSE 1.0 END
                 - coalesce(discount, 0)::DECIMAL(20, 6), 2)::DOUBLE AS predicted_amount,
       0.7::DOUBLE AS confidence, 'rule_based_v0' AS model_version, 'rule_based_fallback' AS method
FROM deals
