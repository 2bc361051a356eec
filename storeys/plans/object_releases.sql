-- One release per building name: the smallest non-null one.
SELECT name AS object_name, min(release_name) AS release_name, count(*) AS objects
FROM construction_objects GROUP BY name
