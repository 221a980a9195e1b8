-- The daily hours of supply that each tariff band promises.
SELECT band, hours::DECIMAL(4, 1) AS min_hours
FROM (VALUES ('Band A', 20), ('Band B', 16), ('Band C', 12), ('Band D', 8), ('Band E', 0))
    promises (band, hours)
