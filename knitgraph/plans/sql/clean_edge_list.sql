SELECT u, v FROM edges
