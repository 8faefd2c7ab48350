SELECT mass, tonnes::DOUBLE AS tonnes
FROM (VALUES ('kg', 0.001), ('t', 1), ('kt', 1000), ('Gg', 1000), ('Mt', 1000000)) m(mass, tonnes)
