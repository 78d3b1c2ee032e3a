-- The tables whose location has all three parts.
SELECT * EXCLUDE (location, matchable) FROM inventory_locations WHERE matchable
