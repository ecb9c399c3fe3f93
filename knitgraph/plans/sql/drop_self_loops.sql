SELECT line_id, src, dst FROM raw WHERE src <> dst
