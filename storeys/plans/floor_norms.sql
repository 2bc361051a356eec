-- uses: takeoff_spec_clean, volume_elements, floor_totals
SELECT element_class, measure, morphotype, floor_type, avg(total) AS norm, count(*) AS floors
FROM floor_totals GROUP BY element_class, measure, morphotype, floor_type
