SELECT vertex, degree, triangles, coefficient FROM with_zeros
