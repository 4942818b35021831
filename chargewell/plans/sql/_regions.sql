regions(canton_abbreviation, canton_name, region_name) AS (
    VALUES ('GE', 'Geneva', 'Lake Geneva region'), ('VD', 'Vaud', 'Lake Geneva region'),
           ('VS', 'Valais', 'Lake Geneva region'), ('BE', 'Bern', 'Espace Mitteland'),
           ('SO', 'Solothurn', 'Espace Mitteland'), ('FR', 'Fribourg', 'Espace Mitteland'),
           ('NE', 'Neuchatel', 'Espace Mitteland'), ('JU', 'Jura', 'Espace Mitteland'),
           ('SG', 'St. Gallen', 'Eastern Switzerland'), ('TG', 'Thurgau', 'Eastern Switzerland'),
           ('AI', 'Appenzell Innerrhoden', 'Eastern Switzerland'),
           ('AR', 'Appenzell Ausserrhoden', 'Eastern Switzerland'),
           ('GL', 'Glarus', 'Eastern Switzerland'), ('SH', 'Schaffhausen', 'Eastern Switzerland'),
           ('GR', 'Graubünden', 'Eastern Switzerland'), ('UR', 'Uri', 'Central Switzerland'),
           ('SZ', 'Schwyz', 'Central Switzerland'), ('OW', 'Obwalden', 'Central Switzerland'),
           ('NW', 'Nidwalden', 'Central Switzerland'), ('LU', 'Lucerne', 'Central Switzerland'),
           ('ZG', 'Zug', 'Central Switzerland'), ('BS', 'Basel-Stadt', 'Northwestern Switzerland'),
           ('BL', 'Basel-Landschaft', 'Northwestern Switzerland'),
           ('AG', 'Aargau', 'Northwestern Switzerland'), ('ZH', 'Zurich', 'Zurich'),
           ('TI', 'Ticino', 'Ticino')
)
