SELECT line_id, line FROM classified WHERE kind <> 'comment'
