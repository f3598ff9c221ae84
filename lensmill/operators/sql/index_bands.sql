-- The refractive index for powers above the first bound and up to the second.
SELECT * FROM (VALUES
    (-1.0::DOUBLE, 1.0::DOUBLE, '1.5'),
    (1.0, 2.5, '1.53'),
    (2.5, 4.5, '1.6'),
    (4.5, 8.0, '1.67'),
    (8.0, 'infinity'::DOUBLE, '1.74')
) AS bands(above, up_to, band)
