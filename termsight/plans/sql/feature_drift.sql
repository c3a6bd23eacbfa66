-- The population stability index of each feature over the deciles of the training set.
WITH cells AS (
    FROM (SELECT 'train' AS side, * FROM training_set WHERE y IS NOT NULL
          UNION ALL BY NAME SELECT 'new' AS side, * FROM new_term_features
          UNION ALL BY NAME SELECT 'neither' AS side)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('_wk0')))
    SELECT feature, side, x
), ordered AS (
    SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE side = 'train' GROUP BY feature
), deciles AS (
    SELECT feature, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM ordered
), binned AS (
    SELECT feature, side, len([cut FOR cut IN cuts IF x > cut + 1e-9]) AS bin FROM cells JOIN deciles USING (feature)
), shares AS (
    SELECT feature, greatest(avg((bin = b)::int) FILTER (side = 'train'), 0.0001) AS earlier,
           greatest(avg((bin = b)::int) FILTER (side = 'new'), 0.0001) AS later
    FROM binned, range(10) AS bins(b)
    GROUP BY feature, b
)
SELECT feature, count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'new') AS n_new,
       avg(x) FILTER (side = 'train' AND isfinite(x)) AS mean_train,
       avg(x) FILTER (side = 'new' AND isfinite(x)) AS mean_new,
       if(n_train > 0 AND n_new > 0,
          (SELECT sum((later - earlier) * ln(later / earlier)) FROM shares WHERE shares.feature = cells.feature),
          NULL) AS psi
FROM cells
GROUP BY feature
