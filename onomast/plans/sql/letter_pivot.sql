-- First-letter shares with one column per letter.
PIVOT (SELECT country, lower(first_letter) AS letter, letter_pct FROM letter_distribution)
ON letter IN (
    'a', 'b', 'c', 'd', 'e', 'f', 'g', 'h', 'i', 'j', 'k', 'l', 'm',
    'n', 'o', 'p', 'q', 'r', 's', 't', 'u', 'v', 'w', 'x', 'y', 'z'
)
USING max(letter_pct)
