-- Each rule that the figures of a set-month break.
SELECT * FROM (
    SELECT
        set_id, year, month,
        unnest([
            if(least(dec_value, fec_value, decxn_value, fecxn_value, consumers) < 0,
                'negative_figure', NULL),
            if(decxn_value > dec_value, 'external_hours_exceed_total', NULL),
            if(fecxn_value > fec_value, 'external_outages_exceed_total', NULL),
            if(dec_value > 0 AND fec_value = 0, 'hours_without_outages', NULL),
            if(dec_value > 24 * day(last_day(make_date(year, month, 1))),
                'longer_than_the_month', NULL),
            if(fec_value > 0 AND consumers = 0, 'outages_without_consumers', NULL)
        ]) AS rule,
        dec_value, fec_value, decxn_value, fecxn_value, consumers
    FROM set_month_measures
)
WHERE rule IS NOT NULL
