-- Every accident row once for every two-wheeler row of the accident.
SELECT accidents.* FROM accidents JOIN typed_vehicles USING (num_acc) WHERE is_two_wheeler
