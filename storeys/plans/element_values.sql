-- uses: takeoff_spec_clean, volume_calcs, elements_of_class
SELECT pv.calc_id, pv.model_version_element_id, pv.value_id, pv.param_id, p.family, p.title, pv.value,
       CASE p.family WHEN 'recognition' THEN 0 WHEN 'standard' THEN 1 WHEN 'calculation' THEN 2 ELSE 3 END AS family_rank
FROM param_values pv
JOIN params p ON p.param_id = pv.param_id AND p.family IN ('recognition', 'standard', 'calculation', 'location')
JOIN elements_of_class c ON c.calc_id = pv.calc_id AND c.model_version_element_id = pv.model_version_element_id
WHERE pv.calc_id IN (SELECT calc_id FROM volume_calcs)
