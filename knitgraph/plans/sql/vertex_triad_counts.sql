SELECT vertex, degree, degree * (degree - 1) // 2 AS pairs, triangles AS closed,
  degree * (degree - 1) // 2 - triangles AS open FROM with_zeros
