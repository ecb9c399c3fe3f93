SELECT src, dst FROM oriented
