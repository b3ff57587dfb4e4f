-- Each state's rank by duration under three ways of averaging.
SELECT
    state,
    state_rank AS rank_by_sets,
    rank() OVER (ORDER BY round(row_mean, 6) DESC) AS rank_by_municipalities,
    CASE WHEN weighted_mean IS NOT NULL THEN
        rank() OVER (ORDER BY round(weighted_mean, 6) DESC NULLS LAST)
    END AS rank_by_consumers,
    greatest(rank_by_sets, rank_by_municipalities, rank_by_consumers)
        - least(rank_by_sets, rank_by_municipalities, rank_by_consumers) AS spread
FROM states_by_duration
LEFT JOIN (SELECT * FROM consumer_weighted_state_means WHERE indicator = 'DEC') USING (state)
