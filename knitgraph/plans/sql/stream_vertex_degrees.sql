-- prelude: events
SELECT vertex, degree FROM state_degrees
