-- Product clicks with their area and city name.
WITH {clicks} SELECT * FROM clicks
