-- The distributors whose details fit the declared lengths.
SELECT *
FROM discos
WHERE length(disco_name) <= 60 AND length(region) <= 30 AND coalesce(length(headquarters), 0) <= 60
