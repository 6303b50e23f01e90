WITH effects AS (
    SELECT list_name, variant_id, if(effect_allele = f[4], beta, -beta) AS effect
    FROM (SELECT *, string_split(variant_id, ':') AS f FROM weight_lists)
    WHERE isfinite(beta) AND len(f) = 4 AND effect_allele IN (f[3], f[4])
    QUALIFY row_number() OVER (PARTITION BY list_name, variant_id ORDER BY line_id) = 1
),
lists AS (SELECT list_name, count(*) AS n FROM effects GROUP BY list_name)
SELECT
    la.list_name AS list_a,
    lb.list_name AS list_b,
    count(b.effect) AS n_shared,
    n_shared / (la.n + lb.n - n_shared) AS jaccard,
    count(*) FILTER (sign(a.effect) * sign(b.effect) > 0) AS n_same_sign,
    nullif(corr(a.effect, b.effect), 'NaN'::DOUBLE) AS beta_correlation
FROM lists la
JOIN lists lb ON la.list_name < lb.list_name
JOIN effects a ON a.list_name = la.list_name
LEFT JOIN effects b ON b.list_name = lb.list_name AND b.variant_id = a.variant_id
GROUP BY la.list_name, lb.list_name, la.n, lb.n
