-- uses: premise_parts, sellable, crm_clean, crm_lot_view, crm_matches
SELECT construction_object_id, stage, kind,
       count(*) FILTER (WHERE on_crm AND on_bim) AS matched,
       count(*) FILTER (WHERE on_crm AND NOT on_bim) AS crm_only,
       count(*) FILTER (WHERE on_bim AND NOT on_crm) AS bim_only,
       CAST(sum(CAST(total_delta AS DOUBLE)) AS DOUBLE) AS total_delta,
       max(abs(total_delta)) FILTER (WHERE on_crm AND on_bim) AS max_abs_delta
FROM crm_matches GROUP BY ALL
