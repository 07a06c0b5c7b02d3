-- Forename facts per country, with one column per year.
PIVOT (SELECT country, 'y' || year AS heading, row_count FROM year_coverage WHERE kind = 'forename')
ON heading IN (
    'y1975', 'y1976', 'y1977', 'y1978', 'y1979', 'y1980', 'y1981', 'y1982', 'y1983', 'y1984', 'y1985', 'y1986',
    'y1987', 'y1988', 'y1989', 'y1990', 'y1991', 'y1992', 'y1993', 'y1994', 'y1995', 'y1996', 'y1997', 'y1998',
    'y1999', 'y2000', 'y2001', 'y2002', 'y2003', 'y2004', 'y2005', 'y2006', 'y2007', 'y2008', 'y2009', 'y2010',
    'y2011', 'y2012', 'y2013', 'y2014', 'y2015', 'y2016', 'y2017', 'y2018', 'y2019', 'y2020', 'y2021', 'y2022',
    'y2023', 'y2024', 'y2025'
)
USING max(row_count)
