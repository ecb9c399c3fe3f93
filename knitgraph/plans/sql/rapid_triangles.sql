-- prelude: events
, starts AS (
  SELECT s.u, s.v, min(p.event_time) AS at, arg_min(p.event_id, p.k) AS id
  FROM summary s JOIN pe p ON p.u = s.u AND p.v = s.v AND p.op = 'add' AND p.k > s.last_remove
  WHERE s.last_op = 'add' GROUP BY s.u, s.v),
timed AS (
  SELECT a.u, a.v, b.v AS w,
         list_sort([{'at': a.at, 'id': a.id, 'out': b.v}, {'at': c.at, 'id': c.id, 'out': a.v},
                    {'at': b.at, 'id': b.id, 'out': a.u}]) AS steps
  FROM starts a JOIN starts b ON b.u = a.v JOIN starts c ON c.u = a.u AND c.v = b.v)
SELECT u, v, w, steps[1].at AS opened_at, steps[3].at AS closed_at, steps[3].out AS introducer, steps[2].out AS first_contact
FROM timed WHERE epoch_us(steps[3].at) - epoch_us(steps[1].at) <= 604800000000
