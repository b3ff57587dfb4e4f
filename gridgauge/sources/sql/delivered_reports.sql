-- Every record of the delivered files whose header has all needed names, typed.
WITH split AS (
    SELECT file_path, regexp_extract_all(
        ltrim(decode(file_bytes), chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM indicator_files
), parsed AS (
    SELECT file_path, list_transform(records, lambda record: list_transform(
        regexp_extract_all(record || ';', '((?:"[^"]*")*[^;]*);', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field))) AS records
    FROM split
), headed AS (
    SELECT
        file_path,
        list_transform(records[1], lambda name: stripped(name)) AS header,
        unnest(records[2:]) AS fields
    FROM parsed
)
SELECT
    file_path,
    cleaned(fields[list_position(header, 'IdeConjUndConsumidoras')]) AS set_id,
    cleaned(fields[list_position(header, 'DscConjUndConsumidoras')]) AS set_name,
    cleaned(fields[list_position(header, 'SigAgente')]) AS utility,
    cleaned(fields[list_position(header, 'SigIndicador')]) AS indicator,
    whole_number(fields[list_position(header, 'AnoIndice')]) AS year,
    whole_number(fields[list_position(header, 'NumPeriodoIndice')]) AS month,
    grouped_number(fields[list_position(header, 'VlrIndiceEnviado')]) AS value,
    dashed_date(fields[list_position(header, 'DatGeracaoConjuntoDados')]) AS published_on
FROM headed
WHERE list_has_all(header, [
    'IdeConjUndConsumidoras', 'DscConjUndConsumidoras', 'SigAgente', 'SigIndicador',
    'AnoIndice', 'NumPeriodoIndice', 'VlrIndiceEnviado', 'DatGeracaoConjuntoDados'])
