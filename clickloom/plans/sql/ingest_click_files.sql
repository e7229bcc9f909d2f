-- Every delivered click line with its status and parsed values.
WITH lines AS (
    SELECT DISTINCT
        file_name, line_no, line,
        list_transform(string_split(line, ','), lambda field: trim(field, ' ' || chr(13))) AS fields
    FROM click_lines
),
texts AS (
    SELECT
        l.file_name, l.line_no, h.fields AS header, len(l.fields) AS width,
        l.fields[list_position(h.fields, 'click_id')] AS click_id,
        l.fields[list_position(h.fields, 'ip')] AS ip,
        l.fields[list_position(h.fields, 'app')] AS app,
        l.fields[list_position(h.fields, 'device')] AS device,
        l.fields[list_position(h.fields, 'os')] AS os,
        l.fields[list_position(h.fields, 'channel')] AS channel,
        l.fields[list_position(h.fields, 'click_time')] AS click_time
    FROM lines l LEFT JOIN lines h ON h.file_name = l.file_name AND h.line_no = 0
    WHERE l.line_no <> 0 AND trim(l.line, ' ' || chr(13)) <> ''
),
checked AS (
    SELECT *, CASE
        WHEN header IS NULL OR NOT list_has_all(
            header, ['click_id', 'ip', 'app', 'device', 'os', 'channel', 'click_time']
        ) THEN 'bad_header'
        WHEN width <> len(header) THEN 'bad_width'
        WHEN NOT regexp_full_match(
            concat_ws(',', click_id, ip, app, device, os, channel), '[0-9]{1,18}(,[0-9]{0,18}){5}'
        ) THEN 'bad_number'
        WHEN try_cast(ip AS BIGINT) > 4294967295
            OR list_max(try_cast([app, device, os, channel] AS BIGINT[])) > 65535 THEN 'bad_number'
        WHEN strftime(try_cast(click_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM click_time
            OR len(click_time) <> 19 OR click_time < '0001' THEN 'bad_time'
        ELSE 'ok'
    END AS status
    FROM texts
),
parsed AS (
    SELECT
        file_name, line_no, status,
        try_cast(if(status = 'ok', click_id, NULL) AS BIGINT) AS click_id,
        try_cast(if(status = 'ok', ip, NULL) AS BIGINT) AS ip,
        try_cast(if(status = 'ok', app, NULL) AS INT) AS app,
        try_cast(if(status = 'ok', device, NULL) AS INT) AS device,
        try_cast(if(status = 'ok', os, NULL) AS INT) AS os,
        try_cast(if(status = 'ok', channel, NULL) AS INT) AS channel,
        try_cast(if(status = 'ok', click_time, NULL) AS TIMESTAMP) AS click_time
    FROM checked
)
SELECT * FROM parsed
