-- Cramer's rule on the covariances of price (a), area (b), bathrooms (c) and appraisal (y).
WITH sales (zipcode, a, b, c, y) AS (
    SELECT zipcode, lastsoldprice, finishedsqft, bathrooms, zestimate FROM houses
), sums AS (
    SELECT zipcode, count(*) AS n, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc, avg(y) AS my,
           var_pop(a) AS aa, var_pop(b) AS bb, var_pop(c) AS cc, var_pop(y) AS yy,
           covar_pop(a, b) AS ab, covar_pop(a, c) AS ac, covar_pop(b, c) AS bc,
           covar_pop(a, y) AS ya, covar_pop(b, y) AS yb, covar_pop(c, y) AS yc
    FROM sales
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY zipcode
), cofactors AS (
    SELECT *, bb * cc - bc * bc AS kaa, ac * bc - ab * cc AS kab, ab * bc - ac * bb AS kac,
           aa * cc - ac * ac AS kbb, ab * ac - aa * bc AS kbc, aa * bb - ab * ab AS kcc,
           aa * kaa + ab * kab + ac * kac AS volume,
           CASE WHEN n >= 10 AND volume > 1e-12 * aa * bb * cc THEN volume END AS determinant
    FROM sums
), slopes AS (
    SELECT *, (kaa * ya + kab * yb + kac * yc) / determinant AS sa,
           (kab * ya + kbb * yb + kbc * yc) / determinant AS sb,
           (kac * ya + kbc * yb + kcc * yc) / determinant AS sc
    FROM cofactors
)
SELECT zipcode, n, my - sa * ma - sb * mb - sc * mc AS intercept, sa AS b_lastsoldprice,
       sb AS b_finishedsqft, sc AS b_bathrooms,
       1 - (1 - (sa * ya + sb * yb + sc * yc) / nullif(yy, 0)) * (n - 1) / nullif(n - 4, 0) AS adj_r2
FROM slopes
