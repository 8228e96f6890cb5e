SELECT person_id, trim(first_name || ' ' || coalesce(middle_name, ''), ' ') AS given,
       given || ' ' || last_name AS display
FROM person
