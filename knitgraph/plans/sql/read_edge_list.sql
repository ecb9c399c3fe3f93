SELECT line_id, src, dst FROM raw
