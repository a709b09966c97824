-- Each client's local outlier factor, from the distances between all distinct profiles.
-- uses: client_features_standardized
WITH placed AS (
    SELECT client_id, [z_kyc_status, z_cross_border, z_high_risk, z_failed, z_aml_score] AS place,
           dense_rank() OVER (ORDER BY place) AS point
    FROM client_features_standardized
), points AS (
    SELECT DISTINCT point, place FROM placed
), pairs AS (
    SELECT a.point, b.point AS other, list_distance(a.place, b.place) AS distance
    FROM points a JOIN points b ON a.point <> b.point
), radii AS (
    SELECT point, list_max(min(distance, 20)) AS k_distance FROM pairs GROUP BY point
), neighbours AS (
    SELECT pairs.* FROM pairs JOIN radii USING (point) WHERE distance <= k_distance * (1 + 1e-9)
), densities AS (
    SELECT n.point, count(*) AS neighbour_count, 1 / avg(greatest(distance, k_distance)) AS density
    FROM neighbours n JOIN radii r ON r.point = n.other
    GROUP BY n.point
), surroundings AS (
    SELECT n.point, avg(density) AS density_around
    FROM neighbours n JOIN densities d ON d.point = n.other
    GROUP BY n.point
)
SELECT client_id, k_distance, coalesce(neighbour_count, 0)::INT AS neighbour_count,
       density_around / density AS outlier_factor
FROM placed LEFT JOIN radii USING (point) LEFT JOIN densities USING (point) LEFT JOIN surroundings USING (point)
