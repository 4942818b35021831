-- include: postal_ext
SELECT id_postal_code, postal_code, canton_abbreviation FROM postal_ext
