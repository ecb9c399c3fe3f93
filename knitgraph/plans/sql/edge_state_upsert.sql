-- prelude: events
SELECT u, v, added_at FROM state
