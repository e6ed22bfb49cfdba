SELECT
    loan_id,
    if(row_number() OVER (ORDER BY md5('42:' || loan_id)) <= ceil(count(*) OVER () / 5), 'valid', 'train') AS split_name
FROM loan_applications
