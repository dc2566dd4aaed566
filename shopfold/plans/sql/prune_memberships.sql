-- Memberships of segments that exist and are active.
SELECT m.* FROM memberships m
WHERE m.segment_id IN (SELECT segment_id FROM segment_defs WHERE is_active)
