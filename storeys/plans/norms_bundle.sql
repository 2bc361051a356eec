-- uses: takeoff_spec_clean, volume_elements, floor_totals, floor_norms
SELECT * FROM floor_norms
