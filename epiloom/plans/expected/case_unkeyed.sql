SELECT NULL::BIGINT AS id, * FROM case_raw
