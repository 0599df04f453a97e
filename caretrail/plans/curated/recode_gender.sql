WITH spellings AS (
    SELECT gender_text, count(*) AS n, coalesce(upper(trim(gender_text, blanks)), '') AS label FROM user_fields
        JOIN settings ON true GROUP BY ALL
)
SELECT gender_text, n,
    CASE WHEN label IN ('F', 'FEMININO', 'FEMALE', 'MULHER') THEN 'FEMININO'
        WHEN label IN ('M', 'MASCULINO', 'MALE', 'HOMEM') THEN 'MASCULINO'
        WHEN label IN ('', 'N/A', 'NAO INFORMADO') THEN 'NAO_INFORMADO'
        ELSE 'OUTRO' END AS curated,
    CASE WHEN label IN ('F', 'FEMININO', 'FEMALE') THEN 'F'
        WHEN label IN ('M', 'MASCULINO', 'MALE') THEN 'M'
        ELSE 'N/I' END AS roster,
    CASE WHEN curated = 'FEMININO' OR label IN ('WOMAN', '2') THEN 'Feminino'
        WHEN curated = 'MASCULINO' OR label IN ('MAN', '1') THEN 'Masculino'
        WHEN label IN ('OUTRO', 'OUTROS', 'OTHER', 'NAO_BINARIO', 'NON-BINARY') THEN 'Outro'
        ELSE 'Não informado' END AS display
FROM spellings
