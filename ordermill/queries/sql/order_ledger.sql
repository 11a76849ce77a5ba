SELECT * EXCLUDE (sales_month)
         REPLACE (price_total::DOUBLE AS price_total, freight_total::DOUBLE AS freight_total,
                  paid::DOUBLE AS paid)
FROM {{exact_ledger}}
