SELECT vertex, triangles FROM vertex_triangles
