SELECT region, percent_late, late_band, percent_pending, pending_band
FROM {{delivery_report}}
