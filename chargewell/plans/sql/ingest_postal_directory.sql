-- include: postal
SELECT postleitzahl, kanton FROM postal_directory
