SELECT vertex, coefficient FROM clustering
