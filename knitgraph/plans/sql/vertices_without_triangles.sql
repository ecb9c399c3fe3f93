SELECT vertex, degree FROM with_zeros WHERE triangles = 0
