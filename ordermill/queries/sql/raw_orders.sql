SELECT * REPLACE (price::DOUBLE AS price, freight_value::DOUBLE AS freight_value,
                  payment_value::DOUBLE AS payment_value)
FROM {{exact_raw_orders}}
