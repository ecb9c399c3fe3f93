SELECT DISTINCT src, dst FROM raw WHERE src <> dst
