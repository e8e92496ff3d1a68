-- Every inbox file under every layout: its text after the preamble, or null if it is not UTF-8.
SELECT file_id, layout,
       regexp_replace(
           try(decode(file_bytes)) || chr(10),
           if(layout = 'C', '^\x{FEFF}?([^\r\n]*(\r\n|\r|\n)){0,3}', '^\x{FEFF}'), ''
       ) AS text
FROM (SELECT *, unnest(['A', 'B', 'C']) AS layout FROM inbox_files)
