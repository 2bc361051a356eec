-- uses: takeoff_spec_clean, volume_elements, floor_totals
SELECT element_class, measure, morphotype, floor_type, count(*) AS floors, min(total) AS min,
       quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median, quantile_cont(total, 0.75) AS q3,
       max(total) AS max
FROM floor_totals GROUP BY element_class, measure, morphotype, floor_type
