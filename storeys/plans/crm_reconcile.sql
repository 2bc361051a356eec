-- uses: premise_parts, sellable, crm_clean, crm_lot_view, crm_matches
SELECT construction_object_id, stage, kind, section_no, floor, lot_index, premise_no_crm, premise_no_bim,
       total_crm, total_bim, total_delta, indoor_delta, balcony_delta, loggia_delta, terrace_delta
FROM crm_matches
