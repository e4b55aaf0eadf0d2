from (
    values ('Biossido di Azoto', 'NO2'), ('Biossido Zolfo', 'SO2'), ('Ozono', 'O3'),
        ('Ossido di Carbonio', 'CO')
) as names(pollutant, formula)
