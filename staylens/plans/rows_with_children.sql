-- Rows whose search included at least one child.
SELECT * FROM stay_events WHERE srch_children_cnt > 0
