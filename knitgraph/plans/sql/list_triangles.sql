SELECT u, v, center FROM triangles
