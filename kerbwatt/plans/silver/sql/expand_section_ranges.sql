-- Every section number that a zone row of the outline lists.
WITH labelled AS (
    SELECT file_name, row_idx, @trimmed(cells[1]) AS label, cells[2] AS listing
    FROM section_outline_grid WHERE row_idx >= 5
), headings AS (
    SELECT file_name, row_idx, regexp_extract(label, '^[0-9]+') AS distrito_id,
           @trimmed(regexp_replace(label, '^[0-9]+\.', '')) AS distrito_nombre
    FROM labelled WHERE regexp_matches(label, '^[0-9]{2,}\.([^0-9]|\z)')
), pieces AS (
    SELECT file_name, row_idx, regexp_extract(label, '^[0-9]+\.[0-9]+') AS codigo_barrio,
           @trimmed(regexp_replace(label, '^[0-9]+\.[0-9]+', '')) AS nombre_barrio,
           unnest(listing.replace('De ', '').replace(' y ', ',').replace(' ', '').split(',')) AS piece
    FROM labelled WHERE regexp_matches(label, '^[0-9]{2,}\.[0-9]')
)
SELECT pieces.file_name, pieces.row_idx, distrito_id, distrito_nombre, codigo_barrio, nombre_barrio,
       unnest(generate_series(try_cast(string_split(piece, 'a')[1] AS BIGINT),
                              try_cast(string_split(piece, 'a')[-1] AS BIGINT))) AS seccion
FROM pieces
ASOF LEFT JOIN headings
    ON pieces.file_name = headings.file_name AND pieces.row_idx >= headings.row_idx
WHERE regexp_full_match(piece, '[0-9]+(a[0-9]+)?')
