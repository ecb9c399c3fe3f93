SELECT vertex, degree FROM degrees
