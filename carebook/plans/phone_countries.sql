-- Users, patients and appointments per country calling code.
WITH numbers AS (
    SELECT id, regexp_extract(regexp_replace(phone_number, '[\s.\-()\[\]]', '', 'g'), '\+?[0-9]{9,}', 0) AS number,
           ltrim(number, '+') AS digits
    FROM users
), coded AS (
    SELECT id, CASE WHEN coalesce(number, '') = '' THEN NULL
        WHEN starts_with(number, '+') OR starts_with(digits, '00') OR (length(digits) > 10 AND NOT starts_with(digits, '0')) THEN
            nullif(regexp_extract(regexp_replace(digits, '^00', ''), '^(1|7|2[07]|21[12368]|2[2346][0-9]|25[0-8]|29[01789]|3[0-469]|3[57][0-9]|38[0-35-79]|4[013-9]|42[013]|5[1-8]|5[09][0-9]|6[0-6]|67[02-9]|68[0-35-9]|69[0-2]|8[1246]|80[08]|85[02356]|87[08]|88[01236]|9[0-58]|96[0-8]|97[0-79]|99[2-68])', 0), '')
        ELSE '84' END AS calling_code
    FROM numbers
), booked AS (SELECT patient_id, count(*) AS n FROM appointments GROUP BY patient_id)
SELECT calling_code, count(DISTINCT c.id) AS users, count(p.id) AS patients, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS appointments
FROM coded c LEFT JOIN patients p ON p.user_id = c.id LEFT JOIN booked b ON b.patient_id = p.id
GROUP BY calling_code
