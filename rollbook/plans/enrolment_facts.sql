SELECT *,
       coalesce(enrolled_date, CASE WHEN regexp_full_match(enrolleddate, '\d{4}(-\d\d){2} (\d\d:){3}\d{3}[+-]\d{4}')
                                    THEN try_strptime(enrolleddate, '%Y-%m-%d %H:%M:%S:%g%z') END) AS enrolment_time,
       coalesce(len(certificates), 0) + coalesce(len(issued_certificates), 0) > 0 AS is_certified,
       coalesce(list_transform(consumption, lambda c: {
           'status': c.status,
           'time': coalesce(c.last_completed_time,
                            CASE WHEN regexp_full_match(c.lastcompletedtime, '\d{4}(-\d\d){2} (\d\d:){3}\d{3}[+-]\d{4}')
                                 THEN try_strptime(c.lastcompletedtime, '%Y-%m-%d %H:%M:%S:%g%z') END)
       }), []) AS reads
FROM user_enrolments
